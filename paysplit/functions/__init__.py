"""Column expressions: text cleaning, masking, tax ids, codes and times."""
