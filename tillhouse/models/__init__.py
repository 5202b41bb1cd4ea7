"""The shop's data models as pure DataFrame transformations, from raw data to the star schema."""
