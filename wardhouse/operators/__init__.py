"""Generic relational operators with no healthcare names in them."""
