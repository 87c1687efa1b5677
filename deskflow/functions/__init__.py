"""Column expressions shared by the jobs; see ``deskflow.functions.columns``."""
