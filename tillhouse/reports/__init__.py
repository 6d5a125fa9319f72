"""Dashboard reports, their exports and the data marts published for reporting tools."""
