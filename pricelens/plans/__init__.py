"""Query plans: named jobs that read the input tables and compose operators."""
