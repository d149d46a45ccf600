"""DataFrame operators: snapshot and command DataFrames in, result DataFrames out."""
