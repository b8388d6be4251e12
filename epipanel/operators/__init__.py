"""DataFrame operators: cleaning, calendars, panels, entities, comparisons,
documents, checks, vintages and forecasts."""
