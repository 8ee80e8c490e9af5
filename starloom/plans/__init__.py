"""Load plans that move extracts through the exchange, staging and temp layers into the star schema."""
