"""Column expressions shared by all models. None of them needs a Python worker."""
