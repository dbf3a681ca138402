"""Full refresh of a lake from its bronze layer."""
