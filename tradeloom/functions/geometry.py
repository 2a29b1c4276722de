"""SQL expressions for great-circle distances."""

EARTH_RADIUS_KM = 6371


def is_finite(value: str) -> str:
    """Check that a double is neither infinite nor NaN. This relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('Infinity'))"


def great_circle_km(start: str, end: str) -> str:
    """Compute the haversine distance in km between two `struct(latitude, longitude)` points; null if either is null."""
    lat_term = f"pow(sin(radians({end}.latitude - {start}.latitude) / 2), 2)"
    lon_term = f"pow(sin(radians({end}.longitude - {start}.longitude) / 2), 2)"
    haversine = f"{lat_term} + cos(radians({start}.latitude)) * cos(radians({end}.latitude)) * {lon_term}"
    distance = (
        f"{2 * EARTH_RADIUS_KM} * asin(sqrt(greatest(0D, least(1D, {haversine}))))"
    )
    return f"if({start} IS NULL OR {end} IS NULL, NULL, {distance})"
