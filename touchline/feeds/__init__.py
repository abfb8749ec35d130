"""Transform landed JSON responses into typed records, table rows and change logs."""
