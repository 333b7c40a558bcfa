"""Generic DataFrame -> DataFrame operators: keys, upserts, profiles and checks."""
