"""Data quality checks that find issues in the raw tables and measure their impact on the reports."""
