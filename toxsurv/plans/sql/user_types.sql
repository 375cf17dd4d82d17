WITH @dispensing_labels@, @user_types@
SELECT * FROM ut
