"""Reports on arrival traffic, traveller demographics and length of stay."""
