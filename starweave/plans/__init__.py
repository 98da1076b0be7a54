"""The warehouse model: schemas, dimension and fact rows, staging layers, loads and reports."""
