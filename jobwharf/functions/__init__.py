"""Column expressions for text, timestamps, JSON, HTML, URLs and locations."""
