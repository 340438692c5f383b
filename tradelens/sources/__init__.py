"""Reading landed trade files and tables, writing report files and tables."""
