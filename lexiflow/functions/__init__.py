"""Column expressions shared by the jobs: tokenising, cleaning, term rules, rendering."""
