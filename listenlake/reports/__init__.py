"""Read-only analytics, implemented as DataFrame transformations."""
