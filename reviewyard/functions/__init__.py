"""Column expressions shared by every layer: JSON, variant access, text and labels."""
