"""Text corpus preprocessing for language model training.

Each module implements one operator as DataFrame functions, and ``jobs`` applies them to a folder of tables. The
rest of the library does not depend on this package.
"""
