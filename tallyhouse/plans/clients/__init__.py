"""Client reports: holdings, banking relationships and payments."""
