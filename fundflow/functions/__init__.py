"""Column expressions shared by the operators; all run inside whole-stage codegen
except the Unicode normalisation, which is an Arrow-batched pandas UDF."""
