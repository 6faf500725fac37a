"""Column expressions shared by all jobs. They use only built-in functions and do not require ANSI mode."""
