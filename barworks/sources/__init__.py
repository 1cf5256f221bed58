"""Readers for landed quote files, the stored history, the bar topic and wide downloads."""
