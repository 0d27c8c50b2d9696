"""Key/value feeds delivered as typed rows. A single feed may be far too large for one task."""
