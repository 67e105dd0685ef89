"""Reading and writing: schemas, CSV, restartable outputs, saved models and scratch space."""
