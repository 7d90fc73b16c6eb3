"""Reading and writing the exam tables."""
