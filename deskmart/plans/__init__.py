"""End-to-end batch jobs that read inputs, run the operators and write the results."""
