"""Job-postings ELT and analytics on Spark: from stored pages to a lake, a serving table and reports."""

__version__ = "0.1.0"
