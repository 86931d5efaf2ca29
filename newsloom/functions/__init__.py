"""Column expressions and NumPy routines that run inside tasks. None of them triggers a shuffle."""
