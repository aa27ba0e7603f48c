"""Analysis of routes through dialogue flows and of session continuations."""
