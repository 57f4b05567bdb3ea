"""Domain-independent relational operators designed to handle hot keys."""
