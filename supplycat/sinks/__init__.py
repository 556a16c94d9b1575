"""Writers of the exports: the spreadsheet-sized billing extract and the tab-delimited supply feed."""
