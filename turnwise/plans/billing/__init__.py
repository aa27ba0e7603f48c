"""Daily billing report and cost analyses for bot traffic."""
