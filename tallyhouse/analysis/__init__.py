"""Payment analyses that go beyond the marts' fixed grains."""
