"""Job plans composed from the operators; each query takes (spark, tables_dir)."""
