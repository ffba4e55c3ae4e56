"""Jobs that write: versioned table store, validated loads, checked appends."""
