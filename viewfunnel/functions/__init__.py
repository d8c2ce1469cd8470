"""Column expressions: participant flags, JSON reading, text formats."""
