SELECT count(*) AS owners, count(*) FILTER (WHERE property_count > 1) AS multi_owners FROM owners
