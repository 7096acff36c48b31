-- One message per successful login and default admin number.
WITH ok AS (SELECT *, strftime(ts, '%d/%m/%Y %H:%M:%S') AS attempt_time FROM auth_attempts WHERE success)
SELECT event_id, recipient, rep_name, phone, attempt_time,
       'Login de representante bem-sucedido: ' || coalesce(rep_name, 'None') || ', telefone ' || coalesce(phone, 'None')
       || ', em ' || attempt_time AS message
FROM ok CROSS JOIN (VALUES ('5511900000001'), ('5511900000002')) AS admins(recipient)
