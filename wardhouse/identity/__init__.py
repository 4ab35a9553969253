"""Entity resolution for people registered under multiple patient IDs."""
