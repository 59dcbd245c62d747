"""Multi-step batch jobs that write tables: surfaces, catalogues, loads."""
