"""Domain logic for the site's records: validation rules, current users, likes and active tags."""
