"""String formatting expressions shared by views, exports and loaders."""


def full_name(last_name: str = "last_name", first_name: str = "first_name") -> str:
    """Concatenate last and first name with a space, treating nulls as empty strings."""
    return f"concat(coalesce({last_name}, ''), ' ', coalesce({first_name}, ''))"


def format_price(price: str) -> str:
    """Format a price with two decimal places as a string, left-padded to eight characters."""
    return f"lpad(CAST({price} AS string), 8, ' ')"


def stable_guid(*parts: str) -> str:
    """Hash the given strings to a deterministic 32-digit hex ID, so replays produce the same ID."""
    return f"upper(md5(to_json(array({', '.join(parts)}))))"


def format_field_list(fields: str) -> str:
    """Format a string map as an array of `name=value` entries sorted by name; empty for a null map."""
    entries = f"transform(array_sort(map_keys({fields})), name -> concat(name, '=', coalesce({fields}[name], '')))"
    return f"coalesce({entries}, array())"
