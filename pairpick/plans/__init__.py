"""End-to-end recommendation jobs composed from the operators, for both tables and files."""
