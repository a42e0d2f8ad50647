"""End-to-end pipelines and reports built from the operators."""
