"""Column builders shared by the plans: identity extraction, the UTC clock and rules."""
