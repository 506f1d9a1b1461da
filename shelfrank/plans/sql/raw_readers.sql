-- Reader profiles as they are.
SELECT user_id, location, age FROM readers
