"""Sources: declared-schema tables, archive selection, ZIP archives and the register snapshot."""
