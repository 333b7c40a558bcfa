"""Jobs of the insurance customer model: each reads input tables from a folder and runs on Spark."""
