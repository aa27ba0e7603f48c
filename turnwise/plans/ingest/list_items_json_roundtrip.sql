-- Nothing is lost on the way through JSON.
SELECT * FROM conversation_list
