"""Jobs that read and write the exam store."""
