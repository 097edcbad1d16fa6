"""Reading and writing tables: Parquet inputs, CSV exchange files, the stored panel."""
