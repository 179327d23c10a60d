SELECT * FROM notification_outcomes
