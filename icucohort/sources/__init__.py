"""Input tables and file extracts."""
