SELECT * FROM listed_visits
