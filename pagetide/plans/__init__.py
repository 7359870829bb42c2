"""End-to-end batch jobs. Each can be rerun to resume after an interruption."""
