"""Writers: the existing destination table and the windowed error files."""
