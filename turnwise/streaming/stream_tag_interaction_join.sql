-- Tag uses with their interaction, if the two lie within a minute.
SELECT tag_use_id, interaction_id, i.session_code, channel_name, text, tag_name,
    (epoch_us(u.create_date) - micros) / 1000000 AS offset_seconds
FROM named_tag_uses u JOIN interactions i USING (interaction_id)
WHERE abs(epoch_us(u.create_date) - micros) <= 60000000
