"""Sources: the raw tables, text files, the message feed and web logs."""
