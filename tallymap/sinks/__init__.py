"""Output writers. Each writes new files alongside the old ones and switches readers over once the write completes."""
