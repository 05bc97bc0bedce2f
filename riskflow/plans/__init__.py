"""End-to-end jobs and reports that read named tables from a folder."""
