"""The jobs: orders, customers, record lines, order CSV files, generic records, data quality."""
