"""Stage-level jobs composed from the operators (detect, classify, rollback, migrate, restore)."""
