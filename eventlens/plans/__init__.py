"""Multi-step batch jobs that load tables and publish reports."""
